import sys

from airside.cli import main

sys.exit(main())
