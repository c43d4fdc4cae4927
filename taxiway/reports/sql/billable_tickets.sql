-- uses: travellers, active
SELECT id_ticket, id_vuelo, ruc_aerolinea, id_persona, categoria, tarifa
FROM travellers JOIN active USING (id_vuelo)
