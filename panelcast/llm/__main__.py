"""The corpus reports on the command line: ``python -m panelcast.llm JOB DATA_DIR [--save FOLDER]``."""

import sys

from panelcast.cli import OPTIONS, main
from panelcast.llm import jobs

REPORTS = (
    jobs.quality_report,
    jobs.licence_report,
    jobs.secret_report,
    jobs.common_line_report,
    jobs.near_duplicate_report,
    jobs.repeated_span_report,
    jobs.contamination_report,
    jobs.language_model_scores,
    jobs.token_report,
    jobs.sentence_piece_report,
    jobs.infilling_report,
    jobs.packing_layout,
    jobs.manifest_report,
)
CORPUS_OPTIONS = {
    "published_root": {
        "help": "verify only the documents that fold to this root, in hex"
    },
    "tokenizer": {
        "help": "a tokenizer file, by its path or by its name in $TOKENIZER_DIR"
    },
}

if __name__ == "__main__":
    sys.exit(
        main(
            jobs={job.__name__: job for job in REPORTS},
            options=OPTIONS | CORPUS_OPTIONS,
        )
    )
