"""Entry point for `python -m purser` and spark-submit."""

from purser.cli import main

if __name__ == "__main__":
    main()
