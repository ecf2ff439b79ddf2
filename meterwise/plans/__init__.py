"""Multi-step jobs: loads, incremental refreshes, month runs, and one job per
question over a folder of landed tables (``meterwise.plans.jobs``)."""
