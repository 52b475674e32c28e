import sys

from staylake.cli import main

sys.exit(main())
