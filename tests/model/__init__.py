"""Brute-force reference implementations of the jobs in plain Python.

They share no code with the library and favour simplicity over speed. A function named after
a job takes the input tables and returns that job's expected rows as tuples.
"""
