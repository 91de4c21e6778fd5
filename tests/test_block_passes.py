"""Tests for passes over blocks, which skip query planning and route each row to its leaf."""

import platform
import subprocess
import sys

import numpy as np
import pytest

PAGE_FAULT_SCRIPT = """
import resource
from fareguard.learning.blocks import _sum_task
for _ in range(4):
    before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    _sum_task(1, 1, lambda block, sums: [block * 2**22 for _ in range(6)], 0, [b"x"])
    print(resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before)
"""


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="The allocator's options are those of glibc.",
)
def test_subsequent_tasks_reuse_allocated_memory(pytestconfig):
    output = subprocess.check_output(
        [sys.executable, "-c", PAGE_FAULT_SCRIPT], cwd=pytestconfig.rootpath
    )
    assert int(output.split()[-1]) < 100
