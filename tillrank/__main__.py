"""Entry point for ``python -m tillrank`` and for ``spark-submit``."""

from tillrank.cli import main

if __name__ == "__main__":
    main()
