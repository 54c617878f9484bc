"""Generic DataFrame operators with no chat-specific logic. All remain exact and parallel under key skew."""
