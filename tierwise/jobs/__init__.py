"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every job reads the tables it needs with their declared schemas, composes the
operators and returns a DataFrame. Jobs that store results write under a fresh
folder of the session's shared checkpoint root unless given ``store_root``.
"""
