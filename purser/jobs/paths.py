"""Default job paths, relative to the working directory of Spark's default file system."""

LABELLED = "input/passengers/labelled"
UNLABELLED = "input/passengers/unlabelled"
LABELS = "input/passengers/labels"
RAW_INPUT = "input/passengers"
UPDATES = "input/updates"
TEXT = "input/text"

OUTPUT = "output/passengers"
MERGED = f"{OUTPUT}/merged"
CLEANED = f"{OUTPUT}/cleaned"
PROCESSED = f"{OUTPUT}/processed"
STATS = f"{OUTPUT}/stats"
CHARTS = f"{OUTPUT}/charts"
ANALYSES = f"{OUTPUT}/analyses"
EXPORT = f"{OUTPUT}/export"
VALIDATED = f"{OUTPUT}/checked"
STORE = f"{OUTPUT}/store"
RESTORED = f"{OUTPUT}/rewound"
MODEL = f"{OUTPUT}/model"
PREDICTED_LABELS = f"{OUTPUT}/predicted_labels"

WORDS = "output/words"
STREAMS = "output/streams"
