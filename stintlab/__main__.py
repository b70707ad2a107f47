"""Run the command line with ``python -m stintlab`` or ``spark-submit``."""

from stintlab.cli import main

if __name__ == "__main__":
    main()
