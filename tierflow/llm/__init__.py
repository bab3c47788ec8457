"""Preparing text corpora for language-model training: cleaning, de-duplication, decontamination, packing and storage."""
