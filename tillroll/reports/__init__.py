"""KPIs, summaries and dashboard tables computed from the curated fact table.

In all reports, null keys form their own group, ``orders`` includes unpriced sales, and ``revenue`` is an exact sum
that defaults to 0 when there are no values. Window functions run only on pre-aggregated rows.
"""
