-- uses: installs_landed
SELECT * FROM installs_landed
