"""Business rules for generating and serving recommendations."""

# Review scores that a movie must exceed to be a ranking candidate or a cold-start recommendation.
CANDIDATE_SCORE_THRESHOLD = 5
COLD_START_SCORE_THRESHOLD = 8

# A user's list is sampled from their top movies, and each page is sampled from that list.
TOP_MOVIES_LIMIT = 350
LIST_SIZE = 40
PAGE_SIZE = 10

# Minimum rating that counts as a like.
LIKED_RATING_THRESHOLD = 3

# Hour (UTC) of the daily retraining run.
RETRAIN_HOUR = 12
