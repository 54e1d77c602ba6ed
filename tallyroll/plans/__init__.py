"""The batch jobs. Each takes a session and a source folder and returns its result.

A job that stores tables also takes ``output``; without it, the job writes to a new folder in the
cluster's shared folder. A ``.sql`` file beside a job states the same result independently.
"""
