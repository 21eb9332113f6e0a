"""Reusable DataFrame operators.

``relational`` (some / none / only / all, division, star joins, price book), ``tables``
(stored tables, views, versioned updates, normalisation), ``aggregates`` (profiles,
statistics, frequencies, ratings), ``dependencies`` (FDs and keys from rows), ``text``
(word counts, inverted index, histograms), ``cleaning`` (casts, repairs, fills,
imputation), ``imputing`` (range repair as a saved pipeline stage), ``features`` (durations, indicators, text vectors), ``windows`` (ordered
positions, latest per key, sorting) and ``ml`` (training, tuning, evaluation).
"""
