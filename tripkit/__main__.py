import sys

from tripkit.cli import main

sys.exit(main())
