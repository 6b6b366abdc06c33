"""End-to-end jobs, one module per subject: ``ratings``, ``friends``,
``weather``, ``purchases``, ``text``, ``heroes`` (co-appearance graph),
``evaluation`` (splits and models), ``approximate`` (sketches), ``validation``
(data checks) and ``reports`` (console-style report lines)."""
