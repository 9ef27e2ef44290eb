import sys

from playlake.cli import main

sys.exit(main())
