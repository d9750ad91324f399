"""The rates job: extract, transform and load steps over a warehouse folder."""
