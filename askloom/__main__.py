"""Run one job from the command line: `python -m askloom codebook --data DIR --output DIR`."""

from askloom.cli import main

main()
