"""The delivery calendar the report jobs run against.

A scheduler passes one load date per day; the jobs below default to the four
daily deliveries held in the input tables, oldest first.
"""

DAILY_LOADS = ("2024-06-01", "2024-06-02", "2024-06-03", "2024-06-04")
LATEST_LOAD = DAILY_LOADS[-1]
