"""Run the CLI with ``python -m armwise`` or ``spark-submit``."""

from armwise.cli import main

if __name__ == "__main__":
    main()
