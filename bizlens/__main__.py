import sys

from bizlens.cli import main

sys.exit(main())
