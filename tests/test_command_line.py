import os
import subprocess
import sys
from glob import glob

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_word_count_is_submitted_with_two_paths(tmp_out):
    with open(f"{tmp_out}/in.txt", "w") as file:
        file.write("b a b\n\na, b\n")
    subprocess.run([sys.executable, "-m", "sparkmine", "word-count", f"{tmp_out}/in.txt", f"{tmp_out}/out"], cwd=ROOT, check=True,
                   capture_output=True, timeout=180)
    lines = [line for part in sorted(glob(f"{tmp_out}/out/part-*")) for line in open(part).read().splitlines()]
    assert lines == ["a\t1", "a,\t1", "b\t3"]
