"""Column expressions shared by the operators.

* ``text``    - white space, number patterns, value typing, number formatting
* ``codes``   - aircraft and payload code tables
* ``geodesy`` - transverse Mercator projection on GRS80
* ``rings``   - footprint rings: parsing, centroid, area, offset, WKT
"""
