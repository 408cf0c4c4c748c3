"""Readers and writers: day files, word lists, LIBSVM series, tables and job outputs."""
