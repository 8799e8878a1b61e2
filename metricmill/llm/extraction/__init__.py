"""Main content extraction from HTML using a conditional random field over the DOM tree."""
