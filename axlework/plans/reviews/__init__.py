"""Product reviews: corpus cleaning, word sequences and sentiment classification."""
