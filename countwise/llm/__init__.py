"""Operators that prepare text collections for training language models:
de-duplication, decontamination, extraction, scoring, filtering and mixing.

Every operator takes and returns DataFrames. Those that read whole texts hand
Arrow batches to numpy inside Spark tasks, many documents at a time
(`text_arrays`); what has to meet across documents meets in Spark shuffles.
"""
