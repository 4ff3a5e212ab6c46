"""Fraud signals: patterns in a card's activity, and links between cards and merchants."""
