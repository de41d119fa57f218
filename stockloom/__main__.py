"""Entry point for ``python -m stockloom`` and spark-submit."""

from stockloom.cli import main

if __name__ == "__main__":
    main()
