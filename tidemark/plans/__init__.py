"""End-to-end jobs.

Each job reads landed tables from a folder, runs the operators, writes the
stored tables it owns into a ``Warehouse`` and returns its result as a
DataFrame.  Jobs called without a warehouse root write into a fresh folder
below the session's warehouse directory.
"""
