"""postpulse: Spark-native feature and engagement analytics for social-media posts.

Parses raw post messages from a message bus or landed JSON-lines files,
computes windowed engagement metrics and hashtag, mention and word counts,
extracts text features (tokens, hashed term frequencies, location bigrams),
and writes results to files, the console or a message bus, in batch or as
Structured Streaming queries.
"""

__version__ = "0.1.0"
