"""Attendance reports and the two base tables that all other jobs build on."""
