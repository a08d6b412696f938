"""Reusable DataFrame steps shared by the analyses.

* ``shares``    per-period shares with a threshold and two denominators
* ``ranking``   global and per-group top-k without full sorts
* ``calendar``  gap-free month calendars from the data's own span
* ``graph``     connected components by label propagation with pointer jumping
"""
