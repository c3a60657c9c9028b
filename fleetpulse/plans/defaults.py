"""Default parameters of the runnable jobs.

Operators never read the clock: every job takes an explicit report time. The
defaults below are what a job uses when run without arguments, matching the
end of the bundled sample month; production schedules pass their own.
"""

# Report time of the bundled jobs (UTC).
REPORT_AS_OF = "2026-03-30 18:00:00"

# Machines used by the single-machine lookups when no list is given.
SAMPLE_IDS = ["ATM-KVO-0000", "ATM-TRM-0000", "ATM-ZEL-0000"]
