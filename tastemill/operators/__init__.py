"""Reusable DataFrame transformations from which the jobs are composed.

"Plays" are rows of non-null ``user_id``, ``track_id`` and ``count``. A user-track pair may have multiple rows.
"""
