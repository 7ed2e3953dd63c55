"""Entry point for `python -m tidemark.llm` and `spark-submit`."""

import sys

from tidemark.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
