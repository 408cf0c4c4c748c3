"""Default topic, token lists and batch sizes for jobs."""

# The default topic: its label in reports, the keyword that selects its posts, and its hashtags.
TOPIC_LABEL = "#superbowl"
TOPIC_KEYWORD = "superbowl"
TOPIC_TAGS = (
    "#SuperBowl2020",
    "#SuperBowl",
    "#SuperBowlLIV",
    "#SuperBowlnaESPN",
    "#superbowltf1",
)

# Uninformative tokens that standard stop-word lists do not cover.
NOISE_TOKENS = ("RT", "c'est", "C’est", ",", ":", "-", "?", "!", "", "&", "(", ")")

# Lines per batch in each of the batch reports.
TRENDING_BATCH_SIZE = 300
TIMELINE_BATCH_SIZE = 1000
TOP_WORDS_BATCH_SIZE = 1000
ENTITIES_BATCH_SIZE = 200
