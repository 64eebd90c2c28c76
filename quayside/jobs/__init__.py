"""Ready-made jobs over a landing-zone folder, their equivalent SQL, and the
runner that executes every configured load."""
