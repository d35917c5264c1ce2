"""A made-up detector for tests: it reads boxes from the first bytes of each image.

Each image's bytes, taken two at a time, give (class id, confidence in percent).
It counts how often it is built, so tests can check it is built once per worker.
"""

from __future__ import annotations

import os


def byte_detector_factory(marker_dir: str):
    """A factory that builds the test detector and leaves a mark per build in ``marker_dir``."""

    def make():
        with open(os.path.join(marker_dir, f"built-{os.getpid()}"), "a") as f:
            f.write("x")

        def detect(images):
            out = []
            for img in images:
                out.append([(img[i], img[i + 1] / 100.0) for i in range(0, len(img) - 1, 2)])
            return out

        return detect

    return make
