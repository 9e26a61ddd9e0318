"""DataFrame-to-DataFrame operators; each works with ``DataFrame.transform``.

Modules: ``parse`` (lines to records), ``messages`` (topic codec),
``tasks`` (events and mentions), ``durations`` (windowed and paired),
``skew`` (time-skew test), ``reports`` and ``topic_reports`` (log health),
``traces`` (multi-line events), ``dataset`` (staged datasets), ``model``
(duration classifier), ``sequence`` and ``ranking`` (skew-safe ordering).
"""
