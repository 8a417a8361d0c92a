"""Models trained on the events.

Training uses all rows. They are first aggregated to counts per grid cell, bin or day,
so that repeated passes are cheap and results do not depend on how the data is partitioned.
"""
