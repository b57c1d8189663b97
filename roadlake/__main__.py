"""Run a lake job: python -m roadlake <command> --lake URI ..."""

import sys

from roadlake.cli import main

sys.exit(main())
