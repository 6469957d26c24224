"""Test the cutting-stock planner's initial basis and its fork safety after Spark starts."""

import subprocess
import sys
from pathlib import Path

import numpy as np

import footfall
from footfall.llm import cutting_stock

# PySpark launches its JVM with a preexec_fn, which forces a real fork().
PLAN_AFTER_FORK_SCRIPT = """
import subprocess, sys
import numpy as np
from footfall.llm.cutting_stock import plan_patterns

subprocess.run([sys.executable, "-c", ""], preexec_fn=lambda: None)
plan_patterns(np.arange(1, 257), np.full(256, 10), 256)
"""


def test_initial_basis_has_correct_inverse():
    lengths = np.arange(1, 257)
    demand = np.random.default_rng(0).integers(1, 900, 256)
    patterns, usage, inverse = cutting_stock._build_initial_basis(lengths, demand, 256)
    assert np.allclose(inverse @ patterns.T, np.eye(256)) and np.allclose(
        inverse @ demand, usage
    )


def test_planning_does_not_hang_after_fork():
    source_root = Path(footfall.__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", PLAN_AFTER_FORK_SCRIPT],
        cwd=source_root,
        timeout=60,
        check=True,
    )
