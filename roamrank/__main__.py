"""Entry point for ``python -m roamrank`` and ``spark-submit``."""

from roamrank.cli import main

if __name__ == "__main__":
    main()
