"""Entry point for ``python -m ninefold`` and ``spark-submit``."""

from ninefold.cli import main

if __name__ == "__main__":
    main()
