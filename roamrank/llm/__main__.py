"""Entry point for ``python -m roamrank.llm`` and ``spark-submit``."""

from roamrank.llm.cli import main

if __name__ == "__main__":
    main()
