"""Column names and labels shared across pipeline stages."""

RECORD_ID = "record_id"
METHOD = "method"
HUMAN_TEXT = "original_abstract"
MACHINE_TEXT = "generated_abstract"
NORMALIZED_TEXT = "normalized_abstract"
CLEANED_TEXT = "fully_cleaned_abstract"
TERM_COUNTS = "term_counts"
FEATURES = "tfidf_features"
SPLIT = "split"

# Authorship labels.
HUMAN = "human"
MACHINE = "ai"

# How a machine text was generated: by polishing the human text, from the paper's title only, or
# from its title and content.
GENERATION_METHODS = ("polishing", "title", "content")
