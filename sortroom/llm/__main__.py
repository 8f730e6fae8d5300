"""The corpus operators on the command line: ``python -m sortroom.llm <job> <data folder> [options]``."""

from sortroom.cli import main
from sortroom.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
