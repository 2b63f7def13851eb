"""Column expressions shared by the operators (tokenizers, hashes, vector math)."""
