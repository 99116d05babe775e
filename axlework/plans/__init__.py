"""The jobs, one package per subject.

A job is a function of a session and a ``Source`` that returns its main result as a DataFrame. Jobs that
also write tables, reports or models take an ``output`` location; without one they write to the shared
scratch folder.
"""
