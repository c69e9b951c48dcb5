"""Every job and report as a function of a session and a location.

The location is an archive folder or a configuration file; see `replay.open_archive`. It is only
read: jobs run on copies of its stored tables, so a query on live data is a dry run.

Beside each query with an exact result stands the same result in plain DuckDB SQL, written without
any thought of scale. It spells out the rules, and the tests compare the query with it.
"""
