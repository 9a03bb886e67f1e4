"""Contact-list verification on Spark.

Given uploaded contact rows, the library standardises names and phone numbers,
screens out malformed, duplicate and blocklisted numbers, joins the rest to
stored reverse-phone lookup replies, and decides by phonetic name similarity
and company aliases whether each number belongs to the contact, their
household, their employer or someone else.

Every step is a ``DataFrame -> DataFrame`` function, so Catalyst plans the
whole job; the only Python stage in the hot path is the phonetic encoder,
which runs once per distinct name.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
