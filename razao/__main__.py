import sys

from razao.cli import main

sys.exit(main())
