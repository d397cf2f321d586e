"""``python -m tenderlake``: see :mod:`tenderlake.cli`."""

from tenderlake.cli import main

main()
