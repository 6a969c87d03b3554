"""umzug: a Spark-native migration of a dating platform's user data.

Raw profile workbooks, hobby XML files, user documents with embedded likes,
messages and friend lists, picture uploads and data-subject requests are
cleansed, merged by normalised e-mail and written as ten normalised tables.
Integrity audits, reports, graph analytics and privacy jobs (export,
rectification, erasure, retention) run over the same DataFrames.

Every job is a DataFrame-to-DataFrame function, so Catalyst plans it and
Spark distributes it; nothing passes through the Spark driver.
"""

from umzug.session import open_session, checkpoint_dir

__all__ = ["open_session", "checkpoint_dir"]
