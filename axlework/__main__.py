import sys

from axlework.cli import main

sys.exit(main())
