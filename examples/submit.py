"""Entry point for running the CLI with ``spark-submit``."""

from cytolake.__main__ import main

if __name__ == "__main__":
    main()
