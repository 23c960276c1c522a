"""Analytics for absence, leave, overtime, working time and staffing.

Most functions take ``days``, the output of :func:`punchloom.plans.days.attendance_days`, so that
table can be materialized once and reused without repeating punch matching.
"""
