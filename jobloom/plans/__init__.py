"""The jobs and reports, by subject.

The modules of a subject work on DataFrames. Its ``queries`` module binds them to a folder of tables, and its
``sql`` folder states the same results in plain SQL for the tests.
"""
