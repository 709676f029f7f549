"""Run a text operator with ``python -m strayfinder.llm``."""

from strayfinder.llm.cli import main

if __name__ == "__main__":
    main()
