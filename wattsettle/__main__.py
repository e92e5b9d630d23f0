import sys

from wattsettle.cli import main

sys.exit(main())
