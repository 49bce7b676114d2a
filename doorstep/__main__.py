"""Runs one job from the command line: ``python -m doorstep JOB DATA_DIR``."""

from doorstep.cli import main

main()
