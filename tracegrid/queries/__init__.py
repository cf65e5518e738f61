"""Every job as a function of a session and a data folder, with its usual parameters.

The folder holds the tables of :mod:`tracegrid.sources.tables`. Jobs that write do so in scratch space and never change
the folder, which makes these functions safe for trial runs. To keep what a job writes, call it from
:mod:`tracegrid.plans` or :mod:`tracegrid.streaming` with folders of your own.
"""
