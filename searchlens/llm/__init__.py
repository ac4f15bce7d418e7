"""Preparing text for language-model training: filters, duplicate removal,
scoring, chat formatting and mixing, each as a Spark job over whole tables."""
